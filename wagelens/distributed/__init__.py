"""Joins, rankings, quantiles and graph operations that stay parallel under key skew."""

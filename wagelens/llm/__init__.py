"""Operators that prepare text, web pages and conversations for training language models."""

from wagelens.distributed.workers import register_pickle_by_value

register_pickle_by_value(__name__)

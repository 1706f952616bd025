"""Salary prediction models and other statistical models of the job market."""

"""Batch jobs that process inputs, write results to output folders and return reports."""

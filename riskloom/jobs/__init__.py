"""Schedulable batch jobs that take their sources and sinks as arguments."""

"""Satellite position feed pipelines: the location log and ground track reports."""

"""Scans and sinks: landing files, station lists, city seeds, stored API responses and tables."""

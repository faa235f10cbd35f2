"""Warehouse models and analyses as DataFrame -> DataFrame functions."""

"""Cleaning and analytic operators: lazy DataFrame -> DataFrame functions."""

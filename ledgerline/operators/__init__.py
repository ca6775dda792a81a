"""Reusable DataFrame operators: cleansing rules, keys, rankings and checks."""

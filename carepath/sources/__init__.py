"""Readers for the raw tables, the delivered-file parser and table publishing."""

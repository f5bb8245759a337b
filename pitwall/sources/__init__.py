"""Readers for raw tables, landed sensor files and relational extracts."""

"""Readers for text files and for the stored tables the jobs work on."""

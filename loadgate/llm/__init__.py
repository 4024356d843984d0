"""Preparing text corpora for language-model training.

Each module holds one operator, general in its arguments, and a job that
applies it to the corpus tables of a folder.  Nothing else in the library
imports this subpackage.
"""

"""Readers and writers: table folders, whole-text folders, word lists and text sinks."""

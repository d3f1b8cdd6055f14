"""Readers and writers: XML dumps, rank text files, input tables and published outputs."""

"""Readers and writers: tables, XML dumps, delimited text, reports and SequenceFiles."""

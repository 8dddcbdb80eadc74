"""Readers and writers: stored tables, landed CSV, change streams, lake folders, JDBC."""

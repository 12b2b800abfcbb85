"""Readers and writers for input folders, stored tables, JSON documents and relational databases."""

"""Readers and writers for tables, databases, landing directories, topics, stores and the data lake."""

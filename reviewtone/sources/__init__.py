"""Readers and writers: tables, JSON Lines files, topics, prediction stores and saved models."""

"""Readers: tables, message topics, rule and dimension tables, file trees."""

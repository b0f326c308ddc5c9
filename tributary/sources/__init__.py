"""Readers for landed and live message-queue topics and for plain tables."""

"""Operators that prepare text, web pages, embeddings and chats as training data."""

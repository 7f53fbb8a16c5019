"""Operators and jobs that prepare text, web pages, chats and embeddings for model training."""

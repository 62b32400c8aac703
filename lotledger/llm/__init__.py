"""Operators that prepare text, embeddings, chats and web pages for training language models.

The rest of lotledger does not depend on this subpackage. ``jobs`` applies each operator to a
landing table.
"""

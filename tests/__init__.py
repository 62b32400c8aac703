"""Tests for the lotledger library."""

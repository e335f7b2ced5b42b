"""Tests for the corpus operators. All documents, pages and chat turns here are synthetic."""

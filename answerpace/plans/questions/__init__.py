"""Question-level wait time analyses, including unanswered questions."""

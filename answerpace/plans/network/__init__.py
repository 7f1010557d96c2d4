"""User network analyses: the asker-answerer graph, head-to-head ratings and topic effects."""

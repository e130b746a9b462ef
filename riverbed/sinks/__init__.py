"""Writers: text lines, topic messages and relational tables."""

"""Distributed operators Spark lacks as built-ins: exact order statistics and global positions."""

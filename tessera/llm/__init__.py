"""Operators that turn raw web text into training data, as Spark jobs."""

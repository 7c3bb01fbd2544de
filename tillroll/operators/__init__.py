"""Table operators: pure ``DataFrame -> DataFrame`` transformations."""

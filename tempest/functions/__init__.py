"""Column functions: JVM string semantics, hashing, and user-function registration."""

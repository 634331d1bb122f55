"""JVM-native column expressions, plus Arrow conversion helpers for NumPy tasks."""

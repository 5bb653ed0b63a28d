"""Model-agnostic DataFrame operators."""

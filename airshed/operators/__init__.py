"""Domain-agnostic DataFrame operators with bounded resource usage under data skew."""

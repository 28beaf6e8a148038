"""Purchase behaviour and revenue reports. Each takes model DataFrames, stored or lazy."""

"""Column-level rules used inside the operators: dates, demographics, sampling, row picks."""

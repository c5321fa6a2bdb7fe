"""Column expressions shared by the operators: stamps, fees, integer text, UTC parts."""

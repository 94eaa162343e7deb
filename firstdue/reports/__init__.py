"""Portfolio reports on the three default signals, ageing and arrears."""

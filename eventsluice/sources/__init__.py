"""Message sources. Every source returns DataFrames with a binary ``payload`` column."""

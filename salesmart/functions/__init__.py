"""Column expressions shared by the operators: money, calendar, statistics and global positions."""

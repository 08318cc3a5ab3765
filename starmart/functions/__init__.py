"""Column expressions shared by loads and reports: exact money arithmetic, dates and labels."""

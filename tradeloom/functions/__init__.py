"""Column expressions for periods, product codes, money and CSV text; all run inside the JVM."""

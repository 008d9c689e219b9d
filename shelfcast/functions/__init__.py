"""Column expressions. Arguments are column names or SQL expressions; everything runs inside the JVM."""

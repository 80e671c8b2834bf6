"""Column expressions for money, time, ledger rows and accounts. All run inside the JVM."""

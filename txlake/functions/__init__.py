"""Column expressions. All run inside the JVM, and none depends on ANSI mode or the session's time zone."""

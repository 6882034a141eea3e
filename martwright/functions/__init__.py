"""Column expressions that are independent of the session's time zone, locale and ANSI mode."""

"""Data quality checks on delivered files and staged rows. Staging only enforces types; these jobs report other issues."""

"""Dashboard measures, each defined once and evaluated for any slice and filter."""

"""The jobs as DataFrame -> DataFrame functions: dashboard, customers, posts, profiling, quality, loads, refresh."""

"""Statistical models fitted to meter readings and loss factors."""

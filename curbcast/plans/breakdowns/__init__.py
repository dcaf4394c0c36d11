"""Breakdowns of the city-wide analyses by weather site, service, agency or community."""

"""Sinks: landing files, raw and staged tables, versioned model tables, audit."""

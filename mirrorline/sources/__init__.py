"""Readers and writers for tables, manifests, bundles, the mirror directory and remote hosts."""

"""DataFrame-to-DataFrame transformations that do not access a mirror or a remote host."""

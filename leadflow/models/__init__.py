"""The language model interface and built-in clients."""

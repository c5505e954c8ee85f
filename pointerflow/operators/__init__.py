"""DataFrame operators over decoded pointer positions."""

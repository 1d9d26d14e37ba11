"""Reports on manifest completion, camera reliability and feed health."""

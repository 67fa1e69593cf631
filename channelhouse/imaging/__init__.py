"""Object detection over the image store."""

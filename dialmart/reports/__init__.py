"""Reports on call traffic, the IVR menu, callers and customers."""

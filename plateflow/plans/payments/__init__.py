"""Payment recording, settlement and accounting jobs."""

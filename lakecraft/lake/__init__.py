"""Lake tables: publishing, reading back, registration and table maintenance."""

"""Customer accounts: registration, logins and abuse detection."""

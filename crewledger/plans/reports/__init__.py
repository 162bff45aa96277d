"""The nineteen standard reports on attendance, absence and time worked."""

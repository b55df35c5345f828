from hypothesis import settings

# Deadlines are unreliable here: the first example loads libraries while Spark competes for CPU.
settings.register_profile("untimed", deadline=None)
settings.load_profile("untimed")

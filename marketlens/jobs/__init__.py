"""Stateful batch jobs. Failed runs and reruns never corrupt the stored state."""

"""Test doubles for an object detection model."""

import json
import sys

from pyspark import cloudpickle

from channelhouse.imaging.pictures import decode_rgb

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class StubDetector:
    """Parses fake image content as a JSON list of detections and fails on any other content."""

    class_names = {0: "person", 1: "bottle", 2: "cup", 3: "book"}

    def load(self):
        return lambda content: [tuple(detection) for detection in json.loads(content)]


class UnloadableDetector(StubDetector):
    def load(self):
        raise OSError("the weights are missing")


class BrightnessDetector(StubDetector):
    """Detects a person in every image, using mean brightness as the confidence score."""

    def load(self):
        return lambda content: [(0, decode_rgb(content).mean() / 255)]

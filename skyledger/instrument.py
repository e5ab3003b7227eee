"""Instrument configuration: emitter allowlists and the source fields for each setting.

Operators take these values as arguments, so supporting another instrument only requires new lists.
"""

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class EmitterFilter:
    """A filter on device and event code. ``ec=None`` matches any code, including null."""

    devices: tuple[str, ...]
    ec: str | None = None


@dataclass(frozen=True)
class Setting:
    """A report column sourced from one device's payload field, or from several fields separated by ``x``."""

    name: str
    device: str
    ec: str | None
    paths: tuple[str, ...]

    @property
    def emitter(self) -> EmitterFilter:
        return EmitterFilter((self.device,), self.ec)


# Event codes and device names, as defined by the instrument software.
CAMERA_CODE = "telem_stdcam"
STAGE_CODE = "telem_stage"
SEEING_CODE = "telem_telsee"
LOOP_CODE = "telem_loopgain"
COMMENT_CODE = "user_log"
STATUS_DEVICE = "observers"
LOOP_DEVICE = "holoop"
TELESCOPE_DEVICE = "tcsi"
SCIENCE_CAMERAS = ("camsci1", "camsci2")
CAMERAS = (*SCIENCE_CAMERAS, "camwfs")
FILTER_WHEELS = {"camsci1": "fwsci1", "camsci2": "fwsci2"}
BENCH_STAGES = (
    "flipacq",
    "stagebs",
    "fwpupil",
    "fwfpm",
    "fwlyot",
    "stagescibs",
    "flipwfsf",
)
STAGES = (*FILTER_WHEELS.values(), *BENCH_STAGES)

# Values of the ``state`` field for the control loop and the shutters.
LOOP_OPEN = "0"
LOOP_CLOSED = "2"
SHUTTER_OPEN = "1"

# The allowlists are identical except that backfills accept every control loop event code.
_ALWAYS_CURATED = (
    EmitterFilter((STATUS_DEVICE,)),
    EmitterFilter(CAMERAS, CAMERA_CODE),
    EmitterFilter((TELESCOPE_DEVICE,), SEEING_CODE),
    EmitterFilter(STAGES, STAGE_CODE),
)
BACKFILL_ALLOWLIST = (*_ALWAYS_CURATED, EmitterFilter((LOOP_DEVICE,)))
LIVE_ALLOWLIST = (*_ALWAYS_CURATED, EmitterFilter((LOOP_DEVICE,), LOOP_CODE))


def _stage(device: str) -> Setting:
    return Setting(device, device, None, ("presetName",))


def _science_camera_settings(camera: str) -> tuple[Setting, ...]:
    return (
        _stage(FILTER_WHEELS[camera]),
        Setting(f"{camera}_exptime", camera, CAMERA_CODE, ("exptime",)),
        Setting(f"{camera}_emgain", camera, CAMERA_CODE, ("emGain",)),
        Setting(f"{camera}_read_out_speed", camera, CAMERA_CODE, ("adcSpeed",)),
        Setting(f"{camera}_shutter_state", camera, CAMERA_CODE, ("shutter.state",)),
        Setting(f"{camera}_roi", camera, CAMERA_CODE, ("roi.h", "roi.w")),
    )


OBSERVATION_NAME = Setting("obsname", STATUS_DEVICE, None, ("obsName",))
LOOP_STATE = Setting("holoop_state", LOOP_DEVICE, None, ("state",))
SEEING = Setting("dimm_fwhm_corr", TELESCOPE_DEVICE, SEEING_CODE, ("dimm_fwhm_corr",))

# All 23 settings, in report column order.
SETTINGS = (
    LOOP_STATE,
    SEEING,
    *_science_camera_settings("camsci1"),
    *_science_camera_settings("camsci2"),
    Setting("camwfs_exptime", "camwfs", CAMERA_CODE, ("exptime",)),
    Setting("camwfs_gain", "camwfs", CAMERA_CODE, ("emGain",)),
    *map(_stage, BENCH_STAGES),
)
SETTING_NAMES = tuple(setting.name for setting in SETTINGS)

# Operator-controlled settings. Seeing is excluded because it is a measurement.
CONTROLS = tuple(setting for setting in SETTINGS if setting != SEEING)

# The combined log accepts any event code for the first science camera.
LOG_SETTINGS = tuple(
    replace(s, ec=None) if s.device == "camsci1" else s for s in SETTINGS
)
